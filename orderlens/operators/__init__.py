"""Pure, lazy DataFrame operators of the order model, grouped by domain."""
