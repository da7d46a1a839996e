"""Small test corpora. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabwright.sources.tables import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "One",
    "one",
    "two Words",
    "É é ß İ ΑΣ\u00a0no\u2003break \u0085 漢字かな 😀 e\u0301 \x00",
    "It's <|endoftext|> we'RE 12³.",
    "x" * 70_000,
    " ".join(f"long{n % 9973} ago" for n in range(60_000)),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key row rank count label score weight draw length first offset anchor version size node "
    "part n_tokens pieces bucket number sequence chat run shard block host path"
).split()


def documents(spark, texts) -> DataFrame:
    """Create a DataFrame of texts with zero-based IDs and extra columns to test name collisions."""
    return with_conflicting_columns(
        create_local_table(spark, enumerate(texts), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "aeinorstlmdu"
) -> list[str]:
    """Generate random words. Short words repeat often, while long words rarely do."""
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(n_words)]


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
