"""Change history of plans, disciplines, units and practices."""
