"""DataFrame -> DataFrame operators: cleaning, current values and analyses."""
