"""Jobs that write to the warehouse: loads, rebuilds, merges and the weekly refresh."""
