"""Graph, market basket, sketch and sampling analyses."""
