"""DataFrame operators: transforms, per-key selection, enrichment, modelling,
graph, approximate and learning operators."""
