"""Table-backed models and tokenizers.

The inference operators accept any model. These require no GPU or downloads: they serve as
baselines and let the full pipeline, from training data to metrics, run on a standard cluster.
"""
