"""Movie service jobs: catalog, recommenders and viewing reports."""
