"""Predictive models. Parameters that scale with the number of users, titles or words are learned and stored as tables;
MLlib is used only for fixed-size models."""
