"""Price raw payment attempts and build the reference tables used for pricing."""
