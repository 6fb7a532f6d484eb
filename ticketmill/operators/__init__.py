"""DataFrame transformations that preprocess tickets and build work items for model inference."""
