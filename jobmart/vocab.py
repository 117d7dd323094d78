"""Fixed vocabularies, keyword tiers and column orders of the posting model.

Every value here is part of the observable behaviour of the pipeline: the cleaning
step keeps only these category labels, the classifiers match these keywords, and
loads into the warehouse are positional, so the column orders matter.
"""

from __future__ import annotations

# Markers the job board shows for a missing value; a cell equal to one becomes NULL.
MISSING_MARKERS = ("Unknown", "Unknown / Non-Applicable")

# Label that stands for "no usable value" in every dimension (key 0 by convention).
FALLBACK_LABEL = "Other / Unknown"

# Company size boxes accepted by cleaning, in the board's order.
SIZES = (
    "1 to 50 Employees",
    "51 to 200 Employees",
    "201 to 500 Employees",
    "501 to 1000 Employees",
    "1001 to 5000 Employees",
    "5001 to 10000 Employees",
    "10000+ Employees",
)

# Company types accepted by cleaning (before the "Company - " prefix is cut).
TYPES = ("Company - Private", "Company - Public", "Other")

# Company sectors accepted by cleaning.
SECTORS = (
    "Aerospace & Defense",
    "Agriculture",
    "Arts, Entertainment & Recreation",
    "Construction, Repair & Maintenance Services",
    "Education",
    "Energy, Mining & Utilities",
    "Financial Services",
    "Government & Public Administration",
    "Healthcare",
    "Hotels & Travel Accommodation",
    "Human Resources & Staffing",
    "Information Technology",
    "Insurance",
    "Legal",
    "Management & Consulting",
    "Manufacturing",
    "Media & Communication",
    "Nonprofit & NGO",
    "Personal Consumer Services",
    "Pharmaceutical & Biotechnology",
    "Real Estate",
    "Restaurants & Food Service",
    "Retail & Wholesale",
    "Telecommunications",
    "Transportation & Logistics",
)

# Company revenue bands accepted by cleaning.
REVENUES = (
    "Less than $1 million (USD)",
    "$1 to $5 million (USD)",
    "$5 to $25 million (USD)",
    "$25 to $100 million (USD)",
    "$100 to $500 million (USD)",
    "$500 million to $1 billion (USD)",
    "$1 to $5 billion (USD)",
    "$5 to $10 billion (USD)",
    "$10+ billion (USD)",
)

# Company industries accepted by cleaning.
INDUSTRIES = (
    "Aerospace & Defense",
    "Farm Support",
    "Crop Production",
    "Culture & Entertainment",
    "Sports & Recreation",
    "Architectural & Engineering Services",
    "Construction",
    "Colleges & Universities",
    "Education & Training Services",
    "Primary & Secondary Schools",
    "Energy & Utilities",
    "Accounting & Tax",
    "Banking & Lending",
    "Financial Transaction Processing",
    "Stock Exchanges",
    "Investment & Asset Management",
    "National Agencies",
    "Municipal Agencies",
    "Health Care Services & Hospitals",
    "Hotels & Resorts",
    "Travel Agencies",
    "HR Consulting",
    "Computer Hardware Development",
    "Enterprise Software & Network Solutions",
    "Internet & Web Services",
    "Information Technology Support Services",
    "Insurance Agencies & Brokerages",
    "Insurance Carriers",
    "Building & Personnel Services",
    "Business Consulting",
    "Membership Organizations",
    "Research & Development",
    "Security & Protective",
    "Chemical Manufacturing",
    "Electronics Manufacturing",
    "Food & Beverage Manufacturing",
    "Health Care Products Manufacturing",
    "Machinery Manufacturing",
    "Transportation Equipment Manufacturing",
    "Consumer Product Manufacturing",
    "Advertising & Public Relations",
    "Film Production",
    "Publishing",
    "Broadcast Media",
    "Video Game Publishing",
    "Grantmaking & Charitable Foundations",
    "Religious Institutions",
    "Civic & Social Services",
    "Consumer Product Rental",
    "Beauty & Wellness",
    "Biotech & Pharmaceuticals",
    "Real Estate",
    "Catering & Food Service Contractors",
    "Restaurants & Cafes",
    "Office Supply & Copy Stores",
    "Wholesale",
    "Automotive Parts & Accessories Stores",
    "Beauty & Personal Accessories Stores",
    "Consumer Electronics & Appliances Stores",
    "Department, Clothing & Shoe Stores",
    "Drug & Health Stores",
    "Food & Beverage Stores",
    "General Merchandise & Superstores",
    "Home Furniture & Housewares Stores",
    "Other Retail Stores",
    "Pet & Pet Supplies Stores",
    "Sporting Goods Stores",
    "Toy & Hobby Stores",
    "Vehicle Dealers",
    "Grocery Stores",
    "Cable, Internet & Telephone Providers",
    "Telecommunications Services",
    "Rail Transportation",
    "Shipping & Trucking",
    "Car & Truck Rental",
    "Airlines, Airports & Air Transportation",
    "Taxi & Car Services",
)

# Clean column -> accepted vocabulary.
CATEGORY_DOMAINS = {
    "companysize": SIZES,
    "companytype": TYPES,
    "companysector": SECTORS,
    "companyindustry": INDUSTRIES,
    "companyrevenue": REVENUES,
}

# Education tiers, highest first; a description is classified by the first tier
# whose keyword occurs anywhere in its lower-cased text.
EDUCATION_TIERS = (
    ("PhD or higher", ("phd", "doctorate", "postdoc")),
    ("Masters", ("msc", "master")),
    ("Undergraduate", ("bachelors", "undergraduate", "associates")),
)

# Seniority tiers, highest first, matched as substrings of the lower-cased title.
EXPERIENCE_TIERS = (
    ("Senior", ("lead", "principal", "senior", "sr", "iv", "manage")),
    ("Mid", ("mid", "ii", "iii")),
    ("Entry", ("entry", "associate", "assc", "i", "junior", "jr")),
)

# The twelve skill flags, in fact-table order; each is a substring of the
# lower-cased description.
SKILLS = (
    "stream", "sql", "gcp", "scala", "dbt", "java",
    "azure", "aws", "batch", "spark", "python", "airflow",
)

# Salary text labels removed before parsing.
SALARY_LABELS = ("Employer Provided Salary:", " (Jobboard est.)")
HOURS_PER_YEAR = 2080

# The 13 fields of a scraped posting, as the scraper names them.
RAW_FIELDS = (
    "CompanyName", "JobTitle", "JobLocation", "EasyApply", "JobDescription",
    "JobSalary", "CompanyRating", "CompanySize", "CompanyType", "CompanySector",
    "CompanyYearFounded", "CompanyIndustry", "CompanyRevenue",
)

CLEAN_COLUMNS = tuple(f.lower() for f in RAW_FIELDS) + ("date", "batch_date")

ENRICHED_COLUMNS = (
    "date", "companyname", "companyrating", "companyrevenue", "companysector",
    "companyindustry", "companysize", "companytype", "companyyearfounded",
    "easyapply", "jobcity", "jobstate", "minsalary", "maxsalary", "averagesalary",
    "companyage", "educationlevel",
) + SKILLS + ("experiencelevel", "batch_date")

# Fact columns in load order; warehouse loads are positional.
FACT_COLUMNS = (
    "date", "companyname", "companyrating", "revenuekey", "sectorkey",
    "industrykey", "sizekey", "typekey", "educationkey", "experiencekey",
    "companyyearfounded", "companyage", "easyapply", "citykey", "statekey",
    "minsalary", "maxsalary", "averagesalary",
) + SKILLS

KEY_COLUMNS = (
    "citykey", "statekey", "sizekey", "typekey", "revenuekey",
    "sectorkey", "industrykey", "educationkey", "experiencekey",
)
