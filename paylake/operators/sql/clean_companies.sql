SELECT company_id, company_name, phone, email, country, website FROM companies
