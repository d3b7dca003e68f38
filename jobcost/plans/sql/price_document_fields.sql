-- uses: _docs
SELECT sku, fetched_at, instancetype, operating_system, location, pre_installed_sw, tenancy, capacity_status,
       current_generation, vcpu, memory, gpu, ondemand_usd
FROM docs
