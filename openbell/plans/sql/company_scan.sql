SELECT short_name, name, active FROM companies
