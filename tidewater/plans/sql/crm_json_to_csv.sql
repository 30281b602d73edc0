-- The CRM records as read back from their CSV copy: the export itself, repeats included.
SELECT full_name, location, code, email FROM crm_customers
