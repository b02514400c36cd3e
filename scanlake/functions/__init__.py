"""Column expressions shared by the jobs. Every function maps Columns to a Column."""
