"""DataFrame-to-DataFrame transformations for each pipeline stage, from raw frames to charts."""
