"""Models trained on the catalogue to impute missing measurements or flag suspect ones."""
