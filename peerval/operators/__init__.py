"""DataFrame operators of the valuation pipeline, one module per stage."""
