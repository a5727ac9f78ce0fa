"""Jobs: each wires sources and operators into one result for a table root."""
