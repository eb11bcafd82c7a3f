"""Car segmentation: impute and scale seven features, then cluster with k-means."""
