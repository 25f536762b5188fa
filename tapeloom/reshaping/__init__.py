"""Table reshaping for analysts: column selection, stacking, pivoting and key generation."""
