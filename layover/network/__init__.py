"""Graph analysis of the transit network: walking transfers, reachability and travel times."""
