"""DataFrame plans: the order-line fact, the catalogue, reports and checks."""
