"""Graph analyses: road geometry and networks, routing, congestion clusters and weather systems."""
