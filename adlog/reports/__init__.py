"""Reports over the fact tables. Each report runs on a snapshot or directly on a warehouse folder."""
