"""End-to-end DataFrame pipelines, one module per business area."""
