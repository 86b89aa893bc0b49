"""Models fitted to the stored close approaches. Fitting uses aggregations and scoring uses column expressions."""
