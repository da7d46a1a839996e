"""Classifiers trained in passes over cached blocks of rows.

Each task computes partial aggregates (gradients, moments, histograms), and only those are merged.
All folds, seeds and hyperparameter settings of a study are fitted in the same passes.
"""
