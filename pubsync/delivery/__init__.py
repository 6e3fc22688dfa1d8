"""Registry delivery: send a DataFrame of requests and return a DataFrame of outcomes."""
