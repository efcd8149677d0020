"""Provider analytics: wholesale tiers, costs, reliability and traffic routing."""
