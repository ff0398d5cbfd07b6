"""Column builders shared by the operators: quantities, dates and stock levels."""
