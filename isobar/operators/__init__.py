"""DataFrame-to-DataFrame transformations; compose them with ``DataFrame.transform``."""
