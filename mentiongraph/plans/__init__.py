"""The jobs, each a DataFrame plan over the tables of one data folder."""
