"""Readers and writers: bucket listings, metadata documents, published catalogs, tiles."""
