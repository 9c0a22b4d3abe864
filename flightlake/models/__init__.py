"""Predictive models, trained with MLlib on earlier flights and tested on later ones."""
