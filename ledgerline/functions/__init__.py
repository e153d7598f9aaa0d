"""Column builders shared by the jobs: parsing, exact rounding and labels."""
