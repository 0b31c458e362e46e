"""DataFrame-to-DataFrame transformations. None of them references a storage path."""
