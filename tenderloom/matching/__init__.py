"""Entity resolution, duplicate award detection and buyer-supplier network analysis."""
