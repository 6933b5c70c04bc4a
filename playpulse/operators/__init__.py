"""DataFrame -> DataFrame building blocks: enrichment of events and the marts built on them."""
