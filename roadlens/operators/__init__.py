"""DataFrame transforms: the detectors, sessions and the reports built on them."""
