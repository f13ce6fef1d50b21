"""Daily fact tables. Each module contains one table's definition, its pure builder function and its job."""
