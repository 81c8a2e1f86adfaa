"""Column functions: state names, recoding, years, ISO text, hashing, sizes."""
