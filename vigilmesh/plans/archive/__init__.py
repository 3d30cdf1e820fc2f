"""Jobs that save and load models, confusion matrices and accuracy histories."""
