"""DataFrame-to-DataFrame operators of the refine pipeline, the star and the reports."""
