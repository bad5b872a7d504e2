"""Models trained on the review log. Predictive models can be saved, loaded and evaluated on later loads."""
