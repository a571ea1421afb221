"""Training-data operators on document tables: copies, languages, quality, sharding, packing and mixing."""
