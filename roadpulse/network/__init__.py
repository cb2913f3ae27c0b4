"""Graph algorithms on the road network: routes, detours, and connected components."""
