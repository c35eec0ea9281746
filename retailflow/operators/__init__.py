"""DataFrame -> DataFrame transformations: curation, sales, stock, quality and alerts."""
