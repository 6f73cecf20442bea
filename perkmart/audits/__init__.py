"""Data quality audits that trace missing, duplicate or misdated fact rows to source errors."""
