"""Analytics on the bipartite customer-product graph, where reviews are the edges."""
