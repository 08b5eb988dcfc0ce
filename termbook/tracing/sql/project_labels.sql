-- uses: report_agreement_level
SELECT * FROM report_agreement_level AS labelled(
    "Customer", "Customer Name", "Subclass", "Secondary Subclass", "Last Name", "First Name",
    "Agreement", "MYD", "MYD End", "Sub Start", "Sub End", "Contact Last Name", "Contact First Name",
    "Contact Email", "Contact Phone", "Length", "Term", "AAR%", "Order Type", "FX",
    "Total Agreement Value", "Monthly Commitment", "Value (Doc)", "Annualized (Doc)", "Renewal (Doc)",
    "Annualized Renewal (Doc)", "Value (USD)", "Annualized (USD)", "Renewal (USD)",
    "Annualized Renewal (USD)")
