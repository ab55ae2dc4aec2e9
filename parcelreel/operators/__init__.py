"""DataFrame operators: pricing, curated credits, co-stars, graphs, ranks, sketches, skew handling."""
