"""Feed readers, the versioned table store, page landing and live page fetching."""
