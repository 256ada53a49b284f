"""Business rules and arithmetic as column expressions. Nothing here triggers a Spark job."""
