"""DataFrame transforms: cleaning, key-first lookups, gazetteer, survivors, extraction, upserts, clusters, the classifier."""
