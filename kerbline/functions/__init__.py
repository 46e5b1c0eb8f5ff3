"""Column expressions: parsing, labelling, geometry and text."""
