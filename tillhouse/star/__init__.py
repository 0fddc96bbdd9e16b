"""Build, validate, store and read the star schema's nine dimensions and six fact tables."""
