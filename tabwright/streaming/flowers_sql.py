"""DuckDB SQL for the final results of the jobs in :mod:`tabwright.streaming.flowers`."""

from tabwright.plans.flowers_sql import FLOWER_FIXED_SCORES

STREAM_FLOWER_SCORING = f"""
    SELECT row_id, score, predicted FROM ({FLOWER_FIXED_SCORES}) WHERE score IS NOT NULL"""
