"""Builders that compose operators into cleaned tables, features and targets, each as a single lazy query plan."""
