"""Reports and statistical models on top of the staged order lines."""
