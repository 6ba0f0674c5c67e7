"""DataFrame -> DataFrame operators of the valuation pipeline."""
