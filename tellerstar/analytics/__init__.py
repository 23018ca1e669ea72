"""Reports and analytics on the star schema. Transactions of every status are included unless stated otherwise."""
