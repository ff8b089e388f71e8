"""DataFrame-to-DataFrame operators: labelling, sampling, dimensions, features, regions, closure, model."""
