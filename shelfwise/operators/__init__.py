"""DataFrame-in, DataFrame-out building blocks: statistics, rankings, splits,
evaluation, metrics, sketches and the model stages."""
