"""Silver, Gold, quality and analytics plans as pure DataFrame transformations."""
