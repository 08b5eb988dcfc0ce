"""Build and publish the agreement-level and product-level reports."""
