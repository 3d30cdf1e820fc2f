"""Jobs that evaluate saved models and logged model outputs."""
