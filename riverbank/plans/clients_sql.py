"""Plain SQL statement of the landed client documents (DuckDB over
``client_profiles``)."""

CLIENTS_BATCH_LANDING_SQL = """
SELECT record_id,
  strftime(timezone('UTC', batch_time), '%Y%m%d_%H%M%S') AS batch,
  struct_pack(name := name, last_name := last_name, username := username, birthday := birthday,
              email := email, telephone_number := telephone_number, is_active := is_active,
              verified := verified) AS personal_info,
  struct_pack(country := country, city := city, street := street, postal_code := postal_code) AS address,
  struct_pack(name := company_name, "type" := company_type) AS company,
  struct_pack(bank := bank, bank_account := bank_account) AS finance,
  struct_pack(registration_date := registration_date) AS metadata
FROM client_profiles
"""

CLIENTS_DIRECTORY_BUILD_SQL = """
SELECT username, record_id, strftime(timezone('UTC', batch_time), '%Y%m%d_%H%M%S') AS batch, name, last_name, birthday,
       email, telephone_number, is_active, verified, country, city, street, postal_code, company_name, company_type,
       bank, bank_account, registration_date, count(*) OVER (PARTITION BY username) AS records
FROM client_profiles
QUALIFY row_number() OVER (PARTITION BY username ORDER BY date_trunc('second', batch_time) DESC, record_id DESC) = 1
"""
