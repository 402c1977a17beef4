"""Schema harmonization, deduplication and density analysis for two public registers of food establishments."""
